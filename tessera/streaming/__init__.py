"""Structured Streaming jobs."""

from tessera.streaming.observations import current_readings, run_observation_upsert, start_observation_upsert

__all__ = ["current_readings", "run_observation_upsert", "start_observation_upsert"]
