"""Replay a data directory's recorded feeds through the streaming jobs, including a restart."""

from pyspark.sql import DataFrame, SparkSession

from orderloom import filesystem
from orderloom.scratch import output_path
from orderloom.sources import shop
from orderloom.streaming.figures import LiveKpis, LiveReturnBands
from orderloom.streaming.orders import CurrentOrders, EnrichedOrders
from orderloom.streaming.return_matches import ReturnMatches
from orderloom.streaming.sales import DailyTopProducts, HourlyRevenue
