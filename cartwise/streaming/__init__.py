"""Structured Streaming jobs over cart-line files as they arrive.

* :mod:`cartwise.streaming.ingest` appends typed cart lines to a Parquet table
  through the exactly-once file sink.
* :mod:`cartwise.streaming.carts` keeps the cart header table (PANIER) and the
  daily sales table current, batch by batch, from the same stream.

Both restart from their checkpoint without losing or repeating lines, and
neither closes a day to late data: a cart's header is always its line with the
smallest line_pos, whenever that line arrives.
"""
