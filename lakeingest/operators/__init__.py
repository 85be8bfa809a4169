"""DataFrame-to-DataFrame operators: statistics, data quality, cleaning, change decoding,
API record parsing and lake bookkeeping."""
