"""Command line for the whole image-reduction job.

    spark-submit --py-files pomona.zip pomona/cli.py <root> <nb_images> <nb_slaves> --out <folder> --catalogue <tables folder>
        [--method pca|svd] [--model cnn_a_flat] [--k 2] [--glob '*.jpg'] [--build package.module:function] [--weights weights.npz]

``--build`` names a function that makes the network in each Python worker from
the arrays of ``--weights`` (None without that option). It returns an object
with ``predict(images)``. Without it a stand-in network is used, which fits the
catalogue entry but has learned nothing.

``nb_images`` and ``nb_slaves`` label the outputs (``results_<n>_<s>_<stamp>``,
``pca_<n>_<s>_<stamp>.csv``, ``report_<n>_<s>_<stamp>.csv``); the clock starts
before the session does, as the timing report includes start-up.
"""

from __future__ import annotations

import argparse
import importlib
import time

import numpy as np


def main(argv: list[str] | None = None) -> None:
    started = time.time()
    parser = argparse.ArgumentParser(prog="pomona", description=__doc__.splitlines()[0])
    parser.add_argument("root", help="folder (any Hadoop URI) holding the images")
    parser.add_argument("nb_images", type=int)
    parser.add_argument("nb_slaves", type=int)
    parser.add_argument("--out", required=True, help="folder for results, projection CSV and reports")
    parser.add_argument("--catalogue", required=True, help="folder holding feature_models.parquet")
    parser.add_argument("--method", choices=["pca", "svd"], default="pca")
    parser.add_argument("--model", default="cnn_a_flat")
    parser.add_argument("--k", type=int, default=2)
    parser.add_argument("--glob", default="*.jpg")
    parser.add_argument("--build", help="package.module:function that builds the network from its weights")
    parser.add_argument("--weights", help=".npz file of weights, read on the driver")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from pomona.catalog import model_row
    from pomona.operators.inference import broadcast_model
    from pomona.plans.pipelines import reduce_images
    from pomona.session import ensure_checkpoint_dir

    spark = SparkSession.builder.appName("pomona reduce images").getOrCreate()
    ensure_checkpoint_dir(spark)
    model = None
    if args.build:
        module, _, function = args.build.partition(":")
        weights = dict(np.load(args.weights)) if args.weights else None
        model = broadcast_model(spark, weights, getattr(importlib.import_module(module), function))
    else:
        print("no --build given: features come from a stand-in network that has learned nothing")
    run = reduce_images(spark, args.root, model_row(spark, args.catalogue, args.model), args.nb_images,
                        args.nb_slaves, args.out, method=args.method, k=args.k, glob=args.glob, started=started, model=model)
    print(f"result: {run.result_path}\nreport: {run.report_path}\nelapsed: {run.elapsed:.3f} s")
    spark.stop()


if __name__ == "__main__":
    main()
