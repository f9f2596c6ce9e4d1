from hypothesis import HealthCheck, settings

# Disable timing checks: examples run alongside a busy JVM, so their timings are unreliable.
settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")
