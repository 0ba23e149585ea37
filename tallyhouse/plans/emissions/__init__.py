"""Monthly power-plant emissions: ingestion, the join to plant locations, and audits of that join."""
