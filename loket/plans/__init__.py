"""Jobs over a folder of exported tables: reports, writes and streams, with reference SQL."""
