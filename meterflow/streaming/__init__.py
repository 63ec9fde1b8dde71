"""Streaming ingestion of arriving landing datasets."""

from meterflow.streaming.demand import demand_table, start_zone_demand_stream, zone_demand
from meterflow.streaming.ingest import arrival_stream, dataset_of, ingest_arrivals, start_arrivals, start_silver_stream

__all__ = ["arrival_stream", "dataset_of", "demand_table", "ingest_arrivals", "start_arrivals", "start_silver_stream",
           "start_zone_demand_stream", "zone_demand"]
