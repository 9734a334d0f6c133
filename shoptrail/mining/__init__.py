"""Graph and pattern mining on the action log and the ad clicks."""
