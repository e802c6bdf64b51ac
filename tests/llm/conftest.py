"""Disable Hypothesis timing checks, which are unreliable when property tests share the machine with Spark."""

from hypothesis import HealthCheck, settings

settings.register_profile(
    "beside spark",
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
    max_examples=300,
)
settings.load_profile("beside spark")
