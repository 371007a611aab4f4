"""Streaming jobs that update tables incrementally as files arrive.

Source data can arrive days late, and no job drops late rows; the watermarked job routes them to a
separate table. Every micro-batch is applied idempotently, so a stopped or crashed stream resumes
from its checkpoint without losing or duplicating rows.
"""
