"""Jobs that update stock tables, starting from the job folder's latest version if one exists."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockloop.operators import inventory, stock_health, warehouse
from stockloop.operators.sales import sales_velocity
from stockloop.session import checkpoint
from stockloop.sources.job_folder import JobFolder, retried_on_conflict


@retried_on_conflict
def set_stock(folder: JobFolder, stock: DataFrame, commands: DataFrame) -> DataFrame:
    """Apply stock counts and resets to ``store_stock``, and report ``unmatched_commands``."""
    stock = folder.latest("store_stock", stock)
    updated = checkpoint(inventory.set_stock(stock, commands))
    folder.commit(
        {
            "store_stock": updated.select(*stock.columns),
            "unmatched_commands": inventory.unmatched_commands(commands, stock),
        }
    )
    return updated


@retried_on_conflict
def safety_stock_points(
    folder: JobFolder, stock: DataFrame, log: DataFrame
) -> DataFrame:
    """Recalculate the reorder points in ``store_stock`` from each item's demand."""
    stock = folder.latest("store_stock", stock)
    updated = checkpoint(stock_health.safety_stock_points(stock, log))
    folder.commit({"store_stock": updated.select(*stock.columns)})
    return updated


@retried_on_conflict
def update_reorder_points(
    folder: JobFolder, stock: DataFrame, log: DataFrame
) -> DataFrame:
    """Set ``warehouse_stock`` reorder points from sales velocity; report ``uncarried_products``."""
    stock = folder.latest("warehouse_stock", stock)
    velocity = checkpoint(sales_velocity(log))
    updated = warehouse.update_reorder_points(stock, velocity)
    folder.commit(
        {
            "warehouse_stock": updated.select(*stock.columns),
            "uncarried_products": velocity.join(stock, "upc", "left_anti"),
        }
    )
    return updated
