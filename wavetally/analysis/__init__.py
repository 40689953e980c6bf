"""Reports and models built on the cleaned answers: data quality, charts, panels and scales."""
