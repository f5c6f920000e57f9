"""Scheduler run history reports: status notices, reliability, missed intervals and signals."""
