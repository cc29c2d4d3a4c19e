"""Where intermediate data goes."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from kestrel.session import checkpoint_root


def test_a_cluster_needs_a_shared_checkpoint_folder():
    # A stand-in for a session on a cluster whose settings name no checkpoint folder.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
