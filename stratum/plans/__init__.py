"""Job plans: the layered models, the hourly refresh and reports built on them."""
