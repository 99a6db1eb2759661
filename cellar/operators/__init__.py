"""DataFrame -> DataFrame building blocks shared by the jobs."""

from cellar.operators import camera, catalog, cells, ordering

__all__ = ["camera", "catalog", "cells", "ordering"]
