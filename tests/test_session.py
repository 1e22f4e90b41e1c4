from routeflow.session import checkpoint_dir, join_path, new_run_dir, work_root


def test_jobs_write_under_the_session_checkpoint_folder(spark):
    root = work_root(spark)
    assert root == checkpoint_dir(spark).rstrip("/")
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second
    assert first.startswith(join_path(root, "job") + "/run-")


def test_join_path_keeps_single_separators():
    assert join_path("/a/", "/b/", "c") == "/a/b/c"


def test_local_path_recognises_plain_and_file_paths():
    from routeflow.session import local_path
    assert local_path("/a/b") == "/a/b"
    assert local_path("file:/a/b") == "/a/b"
    assert local_path("file:///a/b") == "/a/b"
    assert local_path("s3a://bucket/a") is None
