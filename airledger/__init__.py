"""Air-quality analytics on Spark: cleaning, statistics, forecasts and fault prediction."""

from airledger.errors import InputError
from airledger.jobs.store import Store
from airledger.network import Network
from airledger.operators.report import Questions
from airledger.sources.inputs import Inputs
from airledger.sources.tables import Table

__all__ = ["InputError", "Inputs", "Network", "Questions", "Store", "Table"]
