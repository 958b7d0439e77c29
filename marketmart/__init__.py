"""marketmart: a Spark-native ELT and analytics engine for online marketplace data.

Raw extracts of orders, order lines, payments, reviews, products, sellers,
customers and zip geolocation are loaded tolerantly, checked, cleaned into a
star schema (four dimensions, two facts), versioned into a type-2 order
history and reported on. Every step is a DataFrame function, so Catalyst
plans and Spark executes the work at any scale.
"""

__all__ = ["session"]
