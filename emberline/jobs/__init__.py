"""Runnable jobs composed of a source, operators and sinks.

A streaming job takes its input streams, then its sinks, then ``run`` and its parameters, and returns the running
:class:`emberline.streaming.runner.Job`. Restarting it with the same ``run`` resumes it. Every job is also available as
a ``python -m emberline`` subcommand.
"""
