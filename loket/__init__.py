"""Event-ticketing analytics and request processing on Spark.

``loket.plans`` holds the jobs (reports, writes, streams) that take a session
and the folder of exported tables; the other packages hold what they are
built from.
"""
