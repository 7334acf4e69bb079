"""Writers for day-partitioned, merged and versioned tables."""
