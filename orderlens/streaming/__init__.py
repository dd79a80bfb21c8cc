"""Structured Streaming jobs over the shipment-attempt and stock-movement streams."""
