"""Output tables with support for appends, daily partition overwrites and upserts."""
