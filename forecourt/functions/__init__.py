"""Column expressions. All of them run inside the JVM and return null instead of raising on bad data."""

from pyspark.sql import Column

ColumnOrName = Column | str
