"""Runnable jobs. Each takes ``(spark, data_dir)`` plus keyword parameters.

``data_dir`` is the folder holding the landed tables (``shop_customers``,
``shop_orders``, ``order_items``, ``order_payments``, ``feed_locations``,
``feed_responses``, ``synthetic_customers``, ``judge_replies``) as Parquet.
"""
