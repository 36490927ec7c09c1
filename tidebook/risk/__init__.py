"""Protocol risk: stored daily metrics, user-defined alert rules and a composite score."""
