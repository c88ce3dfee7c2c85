"""Jobs that land web service responses and parse them into records.

Given a ``service``, a job calls it and persists a log of every attempt. Otherwise, it reads the log
staged in ``raw_payloads``.
"""
