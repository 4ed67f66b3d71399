"""Streaming jobs that incrementally update a stored table as input files arrive.

Late data is always accepted, so no job uses a watermark. Each micro-batch is committed to the stored
table exactly once, as a single step, and a job restarted with the same ``out_dir``
resumes from its checkpoint. See :class:`tickmere.streaming.job.StreamJob` for the options.
"""
