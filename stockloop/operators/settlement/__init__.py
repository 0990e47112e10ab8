"""Settle baskets, deliveries and stock counts against each store's stock in event order.

Baskets are accepted or rejected atomically, and a rejected basket consumes no stock. An outcome can
therefore depend on earlier outcomes in the same store, so running totals can only give bounds on
the stock level.

- ``events`` normalizes messages into a single event table.
- ``claims`` splits events by item and resolves those that the bounds determine.
- ``contested`` sequentially settles baskets that compete for an item's remaining stock.
- ``replay`` combines both results into a *ledger*.
- ``ledger`` derives outcomes, orders, closing stock and shortages from the ledger.
"""
