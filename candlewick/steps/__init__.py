"""Individual steps of the layer jobs, each runnable in isolation.

Steps return their inputs alongside their results, which helps trace an unexpected value in an
output table back to its source. They all call the same code as the jobs.
"""
