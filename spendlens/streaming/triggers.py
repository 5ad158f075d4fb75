"""Trigger choice shared by the streaming jobs."""

from pyspark.sql.streaming import DataStreamWriter


def apply_trigger(writer: DataStreamWriter, processing_time: str | None) -> DataStreamWriter:
    """``processing_time`` (e.g. ``'1 minute'``) runs continuously; None processes what is available and stops."""
    if processing_time is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time)
