"""A raw, bronze, silver and gold lakehouse for clinical resources, built on PySpark."""

from chartlake.config import Config, load_config
from chartlake.lakehouse import Lakehouse

__all__ = ["Config", "Lakehouse", "load_config"]
