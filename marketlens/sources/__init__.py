"""Raw marketplace tables: declared schemas, readers, cleaning and typed loads."""

from marketlens.sources.tables import MarketTables, read_raw, RAW_SCHEMAS
