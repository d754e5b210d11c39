"""Health monitoring and log access for collectors, gateways and meters."""
