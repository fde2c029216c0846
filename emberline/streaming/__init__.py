"""Structured Streaming runtime for operators: job startup and recovery, state, timers and replays."""
