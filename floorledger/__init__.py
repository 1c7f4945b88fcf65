"""floorledger: incremental, quality-checked analytics for daily gaming-machine figures on Spark.

Landed CSV files are parsed as text, validated and upserted into a raw table on the
natural key; new and corrected raw rows are cast into a typed staging table; marts
summarise staging by venue, machine and day; declarative data checks gate each layer.
Everything is expressed as DataFrame operations so Catalyst plans the work.
"""

__all__ = ["schema"]
