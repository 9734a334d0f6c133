"""Structured Streaming jobs on the ad-click feed and the action log.

Each job stores its checkpoints, state and outputs under one location. When restarted with that location, it resumes
where it stopped. Its results do not depend on micro-batch boundaries.
"""
