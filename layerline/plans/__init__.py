"""The exam lakehouse: bronze, silver and gold layers, their quality, and the registry."""
