"""Root-cause and reliability analyses for alerts. Null measures are treated as 0 unless noted."""
