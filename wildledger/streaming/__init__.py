"""Streaming jobs that update warehouse tables as sighting files arrive."""
