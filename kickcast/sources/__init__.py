"""Read inputs with explicit schemas and publish tables atomically."""
