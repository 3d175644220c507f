"""Analyses over the wide table ``obt`` (``b``), silver listings (``l``) and
silver hosts (``h``), grouped by subject: bookings, hosts, listings, revenue
and the star schema.  Each function takes DataFrames and returns a lazy one."""
