"""Time series analysis and forecasting of orders and revenue."""
