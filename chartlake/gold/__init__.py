"""The gold layer: reporting views over the silver tables and the standard reports on them."""
