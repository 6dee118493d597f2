"""Helpers for simulating a streaming failure between processing a micro-batch and committing it."""

from pathlib import Path


def remove_last_commit(output_dir: str) -> None:
    """Delete the checkpoint's latest commit to simulate a crash, so the last micro-batch is replayed on restart."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
