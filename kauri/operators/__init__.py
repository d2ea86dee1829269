"""DataFrame -> DataFrame transformations over the trade records and classifications."""
