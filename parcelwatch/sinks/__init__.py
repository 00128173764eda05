"""Writers for the published report: CSV, GeoJSON and dated snapshot tables."""
