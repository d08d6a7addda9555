"""Column expressions: points, distances, grid reprojection, feature formulas."""
