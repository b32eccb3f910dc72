"""Streaming jobs that update the warehouse as new files arrive.

No job uses a watermark, because corrections can arrive years late and must still be applied. Spark
may replay a micro-batch after a failure, so all writes are idempotent.
"""
