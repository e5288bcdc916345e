"""Streaming jobs that incrementally update tables from sign-up and charge events.

Each job streams the files of an input table and stores its checkpoint and tables under `output`.
By default it processes all available data, stops and returns its table; rerunning with the same
`output` resumes from the checkpoint. With an `interval`, such as "5 minutes", it keeps running.

Rows can arrive weeks late and be redelivered even later, so there is no watermark and late data is
never dropped. Results are independent of arrival order and micro-batch boundaries.
"""
