from hypothesis import HealthCheck, settings

# Disable timing checks: Spark runs on the same machine, so test timings are unreliable.
settings.register_profile(
    "beside-spark", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("beside-spark")
