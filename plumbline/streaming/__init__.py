"""Structured Streaming jobs that incrementally update tables as files arrive.

The jobs reuse the batch operators, so a stream that has caught up matches the batch query. They
use no watermarks, so late data is never dropped. Every job resumes from its checkpoints, and writes
are idempotent: a retried micro-batch overwrites the output of its previous attempt.
"""
