"""DataFrame -> DataFrame operators: cleaning, versions, indicators, reports."""
