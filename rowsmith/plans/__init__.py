"""Jobs bound to the hotel, staff and bank tables.

Every job function takes the Spark session and the folder holding the raw
tables, and returns a DataFrame. Jobs that change tables also publish them to
a versioned store (see ``rowsmith.sources.store``).
"""
