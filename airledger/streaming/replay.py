"""Backfill a streaming job by replaying stored feeds in ingestion order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airledger.distributed.ordering import estimate_range_bounds, with_blocks
from airledger.network import Network
from airledger.schema import Layout
from airledger.sources.files import Folder
from airledger.sources.inputs import compute_fingerprint
from airledger.streaming.base import StreamJob


def _split_into_deliveries(
    network: Network,
    layout: Layout,
    folder: Folder,
    target_path: str,
    n_deliveries: int,
) -> None:
    """Write a feed's raw rows to range partitions of similar size. An empty feed produces one."""
    raw_df = network.raw(layout)
    bounds = estimate_range_bounds(raw_df, layout.order, n_deliveries)
    with folder.draft() as staging_path:
        if bounds:
            blocks = with_blocks(network.raw_feed(layout), layout.order, bounds)
            blocks.write.partitionBy("block").parquet(folder.locate(staging_path))
        else:
            raw_df.write.parquet(folder.locate(f"{staging_path}/block=0"))
        folder.move(staging_path, target_path)


def replay(job: StreamJob, network: Network, n_deliveries: int = 3) -> DataFrame:
    """Replay the network's feeds through the job, one delivery at a time, and return its result.

    Deliveries land in ``inbox`` under the job's folder, which can then receive live data. An
    interrupted replay resumes where it stopped, and a feed that has since changed is redelivered.
    """
    folder = Folder(job.spark, job.folder)
    versions = {}
    for layout in job.feeds:
        versions[layout] = (
            f"{layout.name}/replay-{compute_fingerprint(job.spark, [network.path(layout)])}"
        )
        folder.create(f"inbox/{layout.name}")
        if not folder.exists(pending_path := f"pending/{versions[layout]}"):
            _split_into_deliveries(network, layout, folder, pending_path, n_deliveries)
    for index in range(n_deliveries):
        for version in versions.values():
            if folder.exists(delivery_path := f"pending/{version}/block={index}"):
                folder.move(delivery_path, f"inbox/{version}-{index}")
        query = job.start(
            folder.locate("inbox"), time_formats=network.inputs.time_formats
        )
        query.awaitTermination()
    return job.result()
