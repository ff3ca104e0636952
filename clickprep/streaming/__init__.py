"""Structured Streaming jobs that keep warehouse tables up to date.

Events can arrive days late and must not be lost, so watermarks are opt-in. Results do not depend
on arrival order, batch boundaries or restarts.

Active slot tracking needs little state per key and uses Spark's state store. The other jobs keep
their state in tables. Each micro-batch is first written partitioned by hour and batch ID, which
makes replays idempotent. The affected hours are then rebuilt from all of their stored data, using
the same code as the batch jobs. Each hour's batches are compacted as they accumulate, and expire
together with the target table.
"""
