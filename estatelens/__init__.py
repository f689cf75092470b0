"""estatelens: Spark jobs for property-listing data.

Captured listing pages, sitemaps and crawler sightings become typed tables;
repeated sightings merge into a current view of each listing with its price
history and change logs; reports answer questions about price drops, trends,
inventory and ingest quality, in batch and with Structured Streaming.
"""

__version__ = "0.1.0"
