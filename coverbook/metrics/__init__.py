"""The metrics layer: nine metrics, each defined once and queryable by any dimension or time grain of its fact table."""
