"""A district-level data mart of infection reports and vaccinations, built with Spark."""

__version__ = "0.1.0"
