"""Streaming jobs that publish, land and consume submissions during the collection period.

Late data is never dropped, so no job sets a watermark. Each job checkpoints its progress in the
lake and resumes exactly where it stopped when restarted with the same `lake_dir`.
"""
