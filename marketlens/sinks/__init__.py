"""Writers: versioned tables, file exports and time-partitioned layouts."""
