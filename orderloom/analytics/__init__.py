"""Exact analyses of sales, products, customers, returns and baskets."""
