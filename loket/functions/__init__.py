"""Column functions for the site's text, id, number, money, label and time rules."""
