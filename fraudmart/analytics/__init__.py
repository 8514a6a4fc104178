"""Analytics for fraud investigators, built on the warehouse and the fraud rules."""
