"""Parallel reader for dBase III and Visual FoxPro tables.

Records are fixed-width, so files are splittable. Spark parses each header, splits the records
into blocks and distributes the blocks across the cluster, where they are decoded column by column.
"""

from fiscalake.sources.dbf.deliveries import DbfArchive, DbfFolder, Deliveries
from fiscalake.sources.dbf.scan import read_dbf

__all__ = ["DbfArchive", "DbfFolder", "Deliveries", "read_dbf"]
