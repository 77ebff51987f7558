"""Writers for CSV reports and for tables updated incrementally with each delivery."""
