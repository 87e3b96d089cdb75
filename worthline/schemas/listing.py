"""Registry of all table definitions."""

from worthline.schemas import bronze, gold, silver
from worthline.schemas.table import Table

TABLES = [
    value
    for layer in (bronze, silver, gold)
    for value in vars(layer).values()
    if isinstance(value, Table)
]
